import pytest

from martkit.llm.native import share_code


@pytest.fixture(autouse=True)
def code_on_workers(spark):
    share_code(spark)
