"""DataFrame-to-DataFrame transformations.

Data may be heavily skewed toward a single user, domain or item. Operators therefore aggregate
before shuffling, and use the `joins` and `ordering` modules to join and order rows.
"""
