"""Text preprocessing for language model training: extraction, filtering, deduplication and mixing.

Document and page operators take a DataFrame and input column names, and return the rows with result
columns added. Other columns pass through regardless of their names, unless a result column of the
same name overwrites them. ``jobs`` applies each operator to a stored table. The rest of the library
doesn't depend on this package.
"""
