"""Text corpus preparation for language model training: filtering, deduplication, scanning, tokenization and layout.

Operators take a DataFrame and the names of its ID and text columns (``key`` and ``text``), and always process full
texts. ``queries`` applies each operator to the tables in a directory. The rest of the library does not depend on this
package.
"""
