"""Operators that turn a raw corpus into training data for a language model.

Each operator module documents its algorithm and edge-case handling. :mod:`rollbook.llm.jobs`
applies the operators to a folder of tables. Nothing else in the library depends on this package.
"""
