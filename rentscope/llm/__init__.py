"""Text preprocessing for language-model training. See the README in this package."""

from rentscope.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
