"""Quality rules as a ledger of bit masks.

Every rule is evaluated once for every document. Its outcome is one bit of `failed`, beside
the measurements that it rests on. A policy is a named, versioned set of rules, hence a mask:
applying one, or asking what each of its rules costs, is bit arithmetic over the
ledger and never reads a text again.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from bosun.llm.words import covered, rows, window_hashes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"

# Rule -> condition under which a document fails it. The position is the bit; add new rules at the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 30 * n_words",
    "repeated_lines": "n_lines >= 4 and 100 * n_dup_lines > 50 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 25 * n_words",
}

# Policy version -> its rules.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_phrases"),
    "strict-1": tuple(RULES),
}


def mask(policy: tuple[str, ...], rules: Mapping[str, str] = RULES) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(rules).index(name) for name in policy)


def measure(text: str | None) -> dict[str, int]:
    """All measurements of one text; a null text has no words.

    `n_dup_lines`: lines with a word that are equal to an earlier one. `n_repeat_words`: words in
    windows of five that occur twice or more in the text, the first included.
    """
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if not words:
        return dict.fromkeys(MEASURES, 0)
    lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
    repeated = 0
    if len(words) >= 6:
        windows = window_hashes(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), 5)
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        if same.any():
            twice = np.zeros(len(windows), bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            repeated = int(covered(np.flatnonzero(twice), 5, len(words)).sum())
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated,
    }


def rule_ledger(docs: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """doc_id, the measurements and `failed`, the bits of all rules that the document fails.

    One row for each row of `docs`, repeated or not; columns other than doc_id and text are not used.
    """
    kind = docs.schema["doc_id"].dataType
    schema = pa.schema([("doc_id", to_arrow_type(kind)), *((m, pa.int64()) for m in MEASURES)])

    def measured(batches):
        for block in rows(batches):
            yield pa.RecordBatch.from_pylist([{"doc_id": r["doc_id"]} | measure(r["text"]) for r in block], schema=schema)

    found = docs.select("doc_id", "text").mapInArrow(measured, f"doc_id {kind.simpleString()}, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(rules.values())]
    failed = bits[0]
    for b in bits[1:]:
        failed = failed.bitwiseOR(b)
    return found.withColumn("failed", failed)


def passes(policy: tuple[str, ...], rules: Mapping[str, str] = RULES) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy, rules))) == 0


def ablations(ledger: DataFrame, policies: Mapping[str, tuple[str, ...]] = POLICIES, rules: Mapping[str, str] = RULES) -> DataFrame:
    """For every policy and rule in it: documents dropped, failing the rule, and kept if the rule alone were left out.

    Documents are counted by their bits first, so what is shuffled is at most one row per task and combination of bits.
    """
    asked = [(name, rule, mask(p, rules), 1 << list(rules).index(rule)) for name, p in policies.items() for rule in p]
    counts = ledger.groupBy("failed").agg(F.count("*").alias("n"))
    each = counts.select("failed", "n", F.explode(F.array(*(F.struct(F.lit(a).alias("policy"), F.lit(b).alias("rule"), F.lit(c).cast("long").alias("mask"), F.lit(d).cast("long").alias("bit")) for a, b, c, d in asked))).alias("q"))
    hit = F.col("failed").bitwiseAND(F.col("q.mask"))
    def total(when: Column) -> Column:
        return F.sum(F.when(when, F.col("n")).otherwise(0))

    return each.groupBy("q.policy", "q.rule").agg(
        total(hit != 0).alias("dropped"),
        total(hit.bitwiseAND(F.col("q.bit")) != 0).alias("failing"),
        total(hit == F.col("q.bit")).alias("only_this_rule"),
    )
