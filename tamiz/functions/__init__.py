"""Scalar expression builders and statistical functions.

``sql``, ``text``, ``numbers`` and ``binning`` take and return Spark SQL expression strings. Jobs apply them to
dozens of columns at once, and a string sends the whole expression to the JVM in one call instead of one per operator.
``tails`` provides the distribution functions used in significance tests.
"""
