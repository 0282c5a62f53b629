"""Jobs that prepare text collections for training language models.

Each module holds one operator with its own general interface, and a query
function of ``(spark, folder)`` that applies it to the tables of a folder.
Nothing else in the library imports this package.
"""
