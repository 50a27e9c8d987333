"""Jobs that write data: staging, loading, backfilling and publishing.

Each job updates a ``target`` folder through atomic :class:`~tillhouse.TableStore` releases and is safe
to rerun after a failure. If no target is given, it writes to a new folder under ``spark.checkpoint.dir``.
"""
