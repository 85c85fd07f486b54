"""Entry points for ``spark-submit`` or ``python -m``: ``convert``, ``analyse`` and ``stream``."""
