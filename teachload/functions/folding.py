"""Unicode folding of names, shipped to executors by value.

This module imports only the standard library and pandas, and is registered
for pickling by value, so Python workers run it without the package being
installed on the cluster.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle


def fold_text(value: str | None) -> str | None:
    """Folds a name for loose comparison.

    Compatibility decomposition, combining marks dropped, lower case, every
    run of Unicode whitespace made one space, then trimmed.
    """
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(bare.lower().split())


def fold_series(names: pd.Series) -> pd.Series:
    return names.map(fold_text, na_action="ignore")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
