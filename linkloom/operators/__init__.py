"""DataFrame-to-DataFrame operators on dumps, link graphs, rankings and run records.

Unless stated otherwise, ``edges`` are distinct ``src, dst`` pairs of non-empty page names, as
returned by ``edges.deduplicate_edges`` and ``triples.extract_edges``.
"""
