"""Column expressions shared by the operators."""

from fimkit.functions.bins import bin_index, item_label, item_code, decode_item
from fimkit.functions.itemsets import clean_item_set, itemset_key
from fimkit.functions.thresholds import min_count, min_count_col, check_support

__all__ = [
    "bin_index",
    "item_label",
    "item_code",
    "decode_item",
    "clean_item_set",
    "itemset_key",
    "min_count",
    "min_count_col",
    "check_support",
]
