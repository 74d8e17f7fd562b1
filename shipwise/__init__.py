"""shipwise: order-fulfilment analytics on Apache Spark.

The package turns a wide, dirty order-line export into seven validated
relational tables, removes months that were recorded incompletely, and runs
delivery, revenue-at-risk and late-delivery-classifier analyses over them.
Every operator is a DataFrame-to-DataFrame function, so Catalyst plans the
whole job and nothing but small aggregates ever reaches the driver.
"""

__version__ = "0.1.0"
