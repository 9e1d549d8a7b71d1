"""bosun: Spark jobs for a sailing club's back office.

Turns nested shop orders, payment records and booking notifications into
yearly reports (orders, memberships, moorings, payments), member
directories, a mooring roster, lesson rosters and ledgers.

Layout:

* `functions` - column expressions (text, dates, money, forms)
* `sources`   - typed scans and webhook decoders
* `operators` - DataFrame -> DataFrame building blocks
* `plans`     - the reports composed from operators
* `sinks`     - publishing reports as partitioned tables and text exports
* `streaming` - continuous order ingest and booking sync
* `jobs`      - ready-to-run jobs of (spark, root folder of landed tables)
"""
