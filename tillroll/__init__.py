"""tillroll: retail sales analytics on Spark DataFrames.

The package turns an online shop's raw tables (sales, customers, a product
catalogue, a payment message log, CSV export drops and policy texts) into
revenue reports, a serving mart, a versioned sales table, data-quality
reports, fraud alerts and grounded question prompts.  Every operator takes
and returns lazy DataFrames so Catalyst plans each report as one job.

Layout:

* ``sources``   -- table readers and writers (Parquet, CSV, ORC, text, messages)
* ``functions`` -- column expressions shared by operators (exact money sums, ...)
* ``operators`` -- DataFrame-to-DataFrame building blocks
* ``streaming`` -- Structured Streaming forms of the payment alerts
* ``plans``     -- named reports and jobs over a folder of raw tables
"""

__version__ = "0.1.0"
