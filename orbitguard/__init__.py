"""orbitguard: satellite conjunction screening as composable Spark DataFrame jobs.

The package lands orbital element catalogues, near-Earth-object feeds and solar
X-ray readings, positions every catalogued object at a common instant, finds
close pairs with a grid-partitioned distance join, and derives risk summaries,
72-hour separation forecasts, manoeuvre recommendations and alert rows.

Layout:
    functions/  column expressions (geometry, classification, text slicing)
    sources/    table readers with declared schemas, partitioned sinks, upserts
    operators/  DataFrame -> DataFrame transforms, one module per domain
    plans/      jobs of (spark, tables_dir) that read the landed tables
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
