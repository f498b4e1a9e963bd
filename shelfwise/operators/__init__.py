"""DataFrame -> DataFrame operators over validated sale lines.

Each operator takes the valid lines (see :func:`shelfwise.sources.feed.valid_lines`
or the stored fact table) and returns a lazy DataFrame.  Operators do no I/O.
"""
