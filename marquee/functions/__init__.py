"""Column expressions for cleaning raw film text: money, integers, dates, lists, flags.

Every function takes and returns a ``Column`` built from Spark built-ins, so the
work stays inside whole-stage code generation with no Python per row.
"""
