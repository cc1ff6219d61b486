"""Load, clean, warehouse and explore student exam records with PySpark.

``functions`` contains column expressions, ``operators`` schema-agnostic DataFrame transformations,
and ``sources`` readers and writers. ``plans`` and ``streaming`` compose them into jobs that run
on the tables declared in ``schema`` and apply the business rules defined in ``rules``.
"""

__version__ = "0.1.0"
