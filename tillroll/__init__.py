"""tillroll: retail customer analytics on Spark.

From raw invoice-line deliveries the library lands and cleans transactions,
builds a star schema, segments customers by recency, frequency and spend (RFM),
predicts customer lifetime value with the BG/NBD and Gamma-Gamma models,
measures cohort retention, mines product association rules and produces the
revenue reports of a sales dashboard. Every step is a DataFrame function that
Spark plans and runs in parallel; Python only touches scalars on the driver
(model parameters, partition offsets) and never holds table rows.

Layout:

- ``sources``   reading landed deliveries, warehouse tables and workbooks; sinks
- ``functions`` column expressions shared by the operators (parsing, rounding,
                calendar, special functions)
- ``operators`` the analytical building blocks (cleaning, star, RFM, CLV,
                cohorts, baskets, reports, audits)
- ``plans``     jobs that read a data folder, run operators and publish tables
- ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
