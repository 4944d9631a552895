"""DataFrame-to-DataFrame transformations that do not read inputs or write outputs themselves.

They share three common schemas:

* *typed deliveries*: delivery rows after :func:`~lanewise.operators.prepare.parse_times`;
* *usable deliveries*: typed deliveries after :func:`~lanewise.operators.prepare.filter_usable_deliveries`;
* a *histogram*: grouping keys, ``lead`` and the number of ``deliveries`` with that lead time.
"""
