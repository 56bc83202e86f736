"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer `doc_id` column and a `text` column. Reporting operators
return `doc_id` plus their own output columns, and filters return the input columns unchanged, so
other input columns can have any name. The rest of the library does not depend on this package.
"""
