"""Column expressions: title parsing, units, calendar fields and pace zones.

Every function here builds a built-in Spark expression, so the work stays in
whole-stage generated code and needs no Python at run time.
"""
