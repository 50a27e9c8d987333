"""Reusable Spark SQL expressions.

Each function takes and returns SQL strings, for use in ``selectExpr``, ``where`` and ``expr``. The
expressions use only built-in functions, so they support whole-stage code generation, and they return the
same results whether ANSI mode is on or off.
"""
