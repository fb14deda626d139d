"""Python scorers for ``publish_external_sentiment`` that map text to a polarity score."""

import re
import sys
from collections.abc import Callable

from pyspark import cloudpickle

from sojourn.sources.dimensions import POLARITIES

Scorer = Callable[[str], float]

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def textblob_polarity(text: str) -> float:
    """Score English text with TextBlob. The optional package is required on every executor."""
    try:
        from textblob.sentiments import PatternAnalyzer
    except ImportError as error:
        raise ImportError("This scorer needs the optional package textblob.") from error
    return PatternAnalyzer().analyze(text).polarity


def word_list_polarity(text: str) -> float:
    """Average the polarity of words found in the built-in lexicon (a dependency-free baseline)."""
    scores = [
        POLARITIES[word]
        for word in re.findall(r"\w+", text.lower())
        if word in POLARITIES
    ]
    return sum(scores) / len(scores) if scores else 0.0
