"""Operators that prepare text for language-model training.

Each module holds one operator as plain DataFrame functions; `queries` binds
them to the tables below a root folder. Nothing else in the library imports
this package.
"""
