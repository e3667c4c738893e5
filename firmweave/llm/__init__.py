"""Operators that turn raw text, pages and vectors into training data for language models.

Each operator reads only its documented columns and ignores all others, regardless of their names.
Functions that filter or rewrite a table pass its other columns through unchanged.
"""

import sys

from firmweave.session import register_module_by_value

register_module_by_value(sys.modules[__name__])
