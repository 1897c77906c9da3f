"""Secrets of forms that no pattern finds and no training example has. All keys are made up for the test."""

from __future__ import annotations

import os
import random
import string

import numpy as np
import pytest

from snapclean.llm import secret_scan
from tests.conftest import data_dir

SOLID = string.ascii_letters + string.digits
SECRETS = {
    "sent with Bearer {} as header": lambda d: "".join(d.choices(SOLID, k=40)),
    "use ghp_{} here": lambda d: "".join(d.choices(SOLID, k=36)),
    "cookie {} set": lambda d: ".".join("".join(d.choices(SOLID + "-_", k=k)) for k in (36, 80, 43)),
    "the key {}== was": lambda d: "".join(d.choices(SOLID + "+/", k=88)),
    "a dump {} ends": lambda d: "holiday-report-" * 20 + "".join(d.choices(SOLID, k=48)),  # only its end is a key
}
HARMLESS = {
    "on {} we": lambda d: f"20{d.randint(10, 30)}-0{d.randint(1, 9)}-{d.randint(10, 28)}T1{d.randint(0, 9)}:00",
    "in {} shown": lambda d: f"images/photos/holiday_{d.randint(1, 999)}.jpg",
    "to {} now": lambda d: f"jane.miller{d.randint(1, 99)}@example.com",
    "call {} today": lambda d: f"+1-{d.randint(200, 999)}-{d.randint(200, 999)}-{d.randint(1000, 9999)}",
    "at {} there": lambda d: f"www.example.org/news/{d.randint(1000, 9999)}/market-report.html",
    "from {} came": lambda d: ".".join(str(d.randint(1, 255)) for _ in range(4)),
}


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def network(spark, request):
    return secret_scan.fit_network(spark.read.parquet(os.path.join(data_dir(request.param), "documents.parquet")))


def found(network, forms):
    draw = random.Random(9)
    texts = {form: [form.format(make(draw)) for _ in range(200)] for form, make in forms.items()}
    return {form: np.mean([any(s.kind == "model" for s in spans) for spans in secret_scan.find(some, network)[0]]) for form, some in texts.items()}


def test_unseen_forms(network):
    shares = found(network, SECRETS)
    assert min(shares.values()) >= 0.9, shares
    shares = found(network, HARMLESS)
    assert max(shares.values()) <= 0.02, shares


def test_whole_candidates_are_read():
    """Wherever pieces are cut, each position of a view counts, and nothing but the view and what fills it up."""
    network, draw = secret_scan.CharacterNetwork(), random.Random(1)
    vectors, kernel, shift = network.weights[:3]

    def strongest(text: bytes) -> np.ndarray:
        codes = np.frombuffer(text, dtype=np.uint8)
        places = [codes[i : i + network.width] for i in range(len(codes) - network.width + 1)]
        return np.maximum(vectors[np.array(places)].reshape(len(places), -1) @ kernel + shift, 0).max(axis=0)

    for size in (5, 40, 87, 88, 89, 172, 173, 5000):
        text = "".join(draw.choices(SOLID, k=size)).encode()
        read = network._responses(network.pieces([text])[0])[-1].max(axis=0)
        assert (strongest(text) <= read + 1e-9).all()
        assert (read <= strongest(text + bytes(secret_scan.PIECE)) + 1e-9).all()
