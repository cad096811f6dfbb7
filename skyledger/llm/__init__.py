"""Operators that prepare a text corpus for training language models.

Document DataFrames have an integer ``doc_id`` and a ``text`` column; vectors have ``vec_id`` and ``embedding``.
Multi-pass operators run eagerly and store intermediate results in ``spark.checkpoint.dir``.
They scan their input more than once, so it must be deterministic, such as a stored table.

The weather warehouse does not depend on this subpackage.
"""

from skyledger.session import register_pickle_by_value

register_pickle_by_value(__name__)
