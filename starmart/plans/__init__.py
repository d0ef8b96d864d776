"""The marts and reports, composed from the load operators.

Each module holds a mart's table declarations, its loads (functions of a
``LoadContext`` and the ``Sources``) and ready-made jobs that take a Spark
session and a source folder and return a DataFrame.
"""
