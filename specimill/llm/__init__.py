"""Operators that prepare a corpus for language model training.

* ``language``: language identification using hyperdimensional n-gram profiles.
* ``near_duplicates``: an exact Jaccard join on word shingles, and its connected components.
* ``decontamination``: detection of benchmark items in documents by word-level edit distance.
* ``secret_scan``: credential detection using a trigram index, and redaction.
* ``toxicity``: fuzzy matching of abusive terms, weighted by context.
* ``url_filter``: filtering by host and path rule lists, and by rules mined from labelled URLs.
* ``token_counts``: per-document token counts using a public tokenizer.
* ``neighbours``: nearest-neighbour vector search by collision counting.
* ``mixing``: per-document sampling counts that bring sources to their target weights.
* ``tool_calls``: linking, ordering and validation of tool calls in chat transcripts.
* ``queries``: entry points that run each operator on a folder of the standard tables.

Operators read only the columns named in their docstrings, so extra columns are allowed. Nothing
else in the library imports this package.
"""
