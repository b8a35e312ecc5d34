"""Batch inference with a caller-supplied language model. This library does not include a model."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A language model takes a batch of prompts and returns one reply per prompt. It runs on the executors.
LanguageModel = Callable[[list[str]], list[str]]


def generate_reply(model: LanguageModel) -> Column:
    """Generate a reply to each row's ``prompt``. The result is non-deterministic, so materialise it before reuse."""

    @F.pandas_udf("string")
    def complete(prompts: pd.Series) -> pd.Series:
        return pd.Series(model(prompts.tolist()), dtype=object)

    return complete.asNondeterministic()("prompt")
