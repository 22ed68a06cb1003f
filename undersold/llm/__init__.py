"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Most operators
scan it more than once, so materialize it first if it is expensive to compute. Nothing else in the
library depends on this package.
"""

from undersold.session import register_module_by_value

register_module_by_value(__name__)
