"""sedimart: layered customer/order reporting on Spark.

Source extracts land in bronze run partitions, customers are kept as a
type-2 slowly changing dimension, orders are linked to it by surrogate key
and counted into a sales mart, and consumers read the newest run through a
stable view. Every layer passes declarative quality suites before it is
published, by partition replacement or keyed upsert, so that any run can be
repeated safely.
"""

__all__ = ["session"]
