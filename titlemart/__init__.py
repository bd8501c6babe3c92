"""titlemart: Spark jobs for a film and television catalogue.

Cleans the catalogue's daily dumps into typed tables, builds and publishes
the fact and genre marts, and runs reports, data-quality checks, feed
streams, graph, similarity and learning jobs — all as Spark DataFrame/SQL
work. Every job is a function ``(spark, base_dir) -> DataFrame`` in
``titlemart.plans`` or ``titlemart.streaming``.
"""

__version__ = "0.1.0"
