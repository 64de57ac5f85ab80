"""Text preprocessing for language-model training: extraction, filtering, deduplication and mixing.

Operators take a DataFrame of documents and return it with result columns appended. Unless
documented otherwise, they all handle edge cases the same way:

- null text is treated as an empty string, and long text is never truncated;
- each input row produces one output row, so duplicate rows get identical results;
- other columns pass through, null or not, unless overwritten by a result column of the same name;
- empty input produces an empty DataFrame with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle the array code by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
