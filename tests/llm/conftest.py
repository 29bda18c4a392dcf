import pytest
from pyspark import cloudpickle


@pytest.fixture(autouse=True)
def tasks_need_no_installed_library(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail any test that pickles code requiring riskframe to be installed on the executors."""
    original_reducer = cloudpickle.Pickler.reducer_override

    def checked_reducer(pickler: cloudpickle.Pickler, value: object) -> object:
        module = str(getattr(value, "__module__", ""))
        assert module.startswith("riskframe.llm") or not module.startswith(
            "riskframe"
        ), value
        return original_reducer(pickler, value)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", checked_reducer)
