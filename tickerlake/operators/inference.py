"""Prompt-per-row inference with a caller-supplied model, run in Arrow batches on the executors.

A model is any object with ``predict(prompts: list[str]) -> list[str]`` returning one JSON text
per prompt; ``model_factory`` builds it once per task, so a heavy model loads once per partition.
Replies are parsed in Spark against the caller's schema; a failed call or an unparseable reply
is recorded per row in ``error`` instead of failing the job.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_infer(
    df: DataFrame,
    template: str,
    fields: Sequence[str],
    model_factory: Callable[[], object],
    schema: T.StructType | str,
    key: str,
    batch_size: int = 32,
) -> DataFrame:
    """Fill ``template`` (printf style, one %s per field) for each row, call the model in batches
    of ``batch_size`` prompts and parse each reply into ``schema``.

    Output: ``key``, ``prompt``, ``reply`` (raw text), ``result`` (parsed struct) and ``error``.
    """
    prompts = df.select(F.col(key), F.format_string(template, *[F.col(f) for f in fields]).alias("prompt"))
    key_type = df.schema[key].dataType.simpleString()

    def run(batches):
        model = model_factory()
        for pdf in batches:
            replies, errors = [], []
            items = pdf["prompt"].tolist()
            for start in range(0, len(items), batch_size):
                chunk = items[start:start + batch_size]
                try:
                    out = list(model.predict(chunk))
                    if len(out) != len(chunk):
                        raise ValueError(f"model returned {len(out)} replies for {len(chunk)} prompts")
                    replies.extend(out)
                    errors.extend([None] * len(chunk))
                except Exception as e:  # a failed call marks its rows, the job goes on
                    replies.extend([None] * len(chunk))
                    errors.extend([f"{type(e).__name__}: {e}"] * len(chunk))
            yield pd.DataFrame({key: pdf[key], "prompt": pdf["prompt"], "reply": replies, "error": errors})

    raw = prompts.mapInPandas(run, f"{key} {key_type}, prompt string, reply string, error string")
    parsed = raw.withColumn("result", F.from_json("reply", schema))
    bad_reply = F.col("reply").isNotNull() & F.try_parse_json("reply").isNull()
    return parsed.select(
        key, "prompt", "reply", "result",
        F.when(F.col("error").isNotNull(), F.col("error")).when(bad_reply, F.lit("reply is not valid JSON")).alias("error"),
    )


class LexiconModel:
    """A deterministic stand-in model: counts lexicon phrases in the prompt and replies with JSON
    ``{"themes": {...}, "tone": "positive" | "negative" | "neutral"}``. Useful as a baseline and
    for running the inference job without a hosted model."""

    def __init__(self, lexicon: dict[str, list[str]], positive: str, negative: str):
        self._patterns = {t: re.compile(r"\b(" + "|".join(map(re.escape, p)) + r")\b", re.I) for t, p in lexicon.items()}
        self._positive, self._negative = positive, negative

    def predict(self, prompts: list[str]) -> list[str]:
        out = []
        for p in prompts:
            counts = {t: len(rx.findall(p or "")) for t, rx in self._patterns.items()}
            score = counts.get(self._positive, 0) - counts.get(self._negative, 0)
            tone = "positive" if score > 0 else "negative" if score < 0 else "neutral"
            out.append(json.dumps({"themes": counts, "tone": tone}))
        return out
