"""Column expressions: strict parsing, exact money arithmetic, ratios, date and text helpers.

All use Spark built-in functions and run in the JVM. Helpers that are applied to all 50 sale
columns at once return SQL strings, so that a wide projection takes a single call to Spark.
"""
