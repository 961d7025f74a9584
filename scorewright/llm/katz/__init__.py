"""A trigram language model with Katz backoff (Katz, 1987), with distributed fitting and scoring.

``index_corpus`` encodes texts as word ids, ``fit_model`` writes the model's partitioned tables, and ``score_corpus``
evaluates it token by token. ``score_documents`` applies a stored model to other texts. No n-gram is ever pruned.
"""

from scorewright.llm.katz.corpus import Corpus, index_corpus
from scorewright.llm.katz.model import KatzModel, fit_model, load_model
from scorewright.llm.katz.scoring import score_corpus, score_documents

__all__ = [
    "Corpus",
    "KatzModel",
    "fit_model",
    "index_corpus",
    "load_model",
    "score_corpus",
    "score_documents",
]
