"""DataFrame-to-DataFrame transformations.

Operators are independent of storage locations and the current time. Those that iterate, or that
profile their input to split skewed groups, trigger Spark jobs eagerly when called.
"""
