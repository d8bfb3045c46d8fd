"""Column expressions: URL parsing, capture times, half-year labels and identities.

All helpers return native ``Column`` expressions, so they stay inside
whole-stage code generation and never cross into Python.
"""
