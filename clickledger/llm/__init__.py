"""Text corpus preprocessing for language model training.

| module | what it does |
|---|---|
| ``quality`` | rule-based quality metrics and isolation forest anomaly filtering |
| ``jaccard`` | exact Jaccard similarity join on word shingles, and its connected components |
| ``decontamination`` | benchmark contamination detection |
| ``repeats`` | detection of passages duplicated from an earlier document |
| ``personal_data`` | PII span detection using weak supervision |
| ``licenses`` | license notice detection, including modified notices |
| ``mixing`` | temperature-based source mixing under a token budget |
| ``sharding`` | stable, rack- and region-aware shard assignment |
| ``warc`` | reading and writing web archives as a table of chunks |
| ``chat`` | per-speaker views of each conversation |

``queries`` applies each of them to a data folder. Nothing else in the library depends on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
