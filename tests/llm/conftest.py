import pytest

from skyherald.llm import pii, plans
from skyherald.llm.pii_examples import generate_synthetic_examples


@pytest.fixture(scope="session")
def tokenizer():
    return plans.load_default_tokenizer()


@pytest.fixture(scope="session")
def tagger(spark):
    return pii.fit_pii_tagger(generate_synthetic_examples(spark))
