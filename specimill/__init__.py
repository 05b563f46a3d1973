"""Spark jobs that turn specimen records into a JSON object store and a search index.

* ``functions``: column expressions (keys, JSON, search documents, delimited text).
* ``operators``: DataFrame-to-DataFrame transformations.
* ``sources``: readers and writers for tables, staged files, archives, the store and the index.
* ``plans``: batch jobs that connect sources and operators.
* ``streaming``: streaming equivalents of the batch jobs.
* ``commands``: job entry points, exposed on the command line by ``cli``.
* ``queries``: reports and trial runs over a directory of the standard tables.
"""
