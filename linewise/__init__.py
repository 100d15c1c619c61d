"""linewise: Spark jobs over line-oriented text.

Delimited files with a header line and plain prose, read as *lines frames*
(``path``, ``seq``, ``line``): keyed counts and exact means that skip each
file's header, merging of partial results, word reversal, positioned file
reading, sorted and bucketed text output, and streaming versions of the
main jobs. See the README for the layout and the design for scale.
"""
