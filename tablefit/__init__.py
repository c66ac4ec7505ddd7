"""tablefit: train, apply and inspect predictive models on large tables with Spark.

The package turns labelled tables and LIBSVM text into Spark ML pipelines and
returns everything it computes (metrics, predictions, model structure,
profiles) as DataFrames, so results stay distributed and composable.

Layout:

- ``sources``    reading tables, parsing and writing LIBSVM and delimited text,
                 and the versioned keyed tables that batch and stream upserts use.
- ``functions``  column expressions: the keyed split, text normalisation,
                 vector spelling.
- ``operators``  DataFrame-to-DataFrame steps: cleaning, feature stages,
                 learners, metrics, profiles and model inspection.
- ``plans``      end-to-end jobs for each dataset family (weather, LIBSVM,
                 tumour samples, text, sensor vectors, documents).
- ``streaming``  Structured Streaming versions of conversion, scoring,
                 upsert and per-day accuracy.
"""

__all__ = ["functions", "operators", "plans", "session", "sources", "storage", "streaming"]
