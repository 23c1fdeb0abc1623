"""orderscope: retail order-line analytics on Spark.

Analyses are lazy ``DataFrame -> DataFrame`` functions in ``orderscope.plans``;
``orderscope.jobs`` runs each over a folder of tables.
"""
