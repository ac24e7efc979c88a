"""Shared training utilities for small models: size-limited sampling of untruncated texts and the Adam optimizer."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.workers import clean_text


def text_digest_and_size() -> list[Column]:
    """Return ``digest`` and ``bytes`` columns, used to sample texts without shuffling their content."""
    return [
        F.xxhash64(clean_text()).alias("digest"),
        F.octet_length(clean_text()).alias("bytes"),
    ]


@dataclass(frozen=True)
class SampleLimits:
    """Hard limits on a sample's number of distinct ``texts`` and total size in ``bytes``."""

    texts: int
    bytes: int

    def draw(self, text_metadata: DataFrame) -> list[int]:
        """Sample digests independently of partitioning. Texts over twice the per-text byte budget are taken last."""
        is_long = F.col("bytes") > 2 * self.bytes / self.texts
        sampled_digests, remaining_bytes = [], self.bytes
        for digest, size in (
            text_metadata.select("digest", "bytes")
            .distinct()
            .orderBy(is_long, "digest")
            .take(self.texts)
        ):
            if size <= remaining_bytes:
                sampled_digests.append(digest)
                remaining_bytes -= size
        return sampled_digests


def fetch_texts(docs: DataFrame, digests: Collection[int]) -> dict[int, str]:
    """Collect the texts matching ``digests`` to the driver, keyed by digest."""
    if not digests:
        return {}
    digest_literals = ", ".join(f"{digest}L" for digest in digests)
    texts = docs.select(clean_text().alias("text")).select(
        text_digest_and_size()[0], "text"
    )
    return dict(texts.where(f"digest IN ({digest_literals})").distinct().collect())


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: dict[str, np.ndarray], epsilon: float = 1e-8):
        self._parameters = parameters
        self._epsilon = epsilon
        self._steps = 0
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }

    def step(self, gradients: dict[str, np.ndarray], rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient * gradient - self._squares[name])
            m_hat = self._means[name] / (1 - 0.9**self._steps)
            v_hat = self._squares[name] / (1 - 0.99**self._steps)
            self._parameters[name] -= rate * m_hat / (np.sqrt(v_hat) + self._epsilon)
