"""Executor code is pickled by value, so it must deserialize in a process that cannot import the package."""

import subprocess
import sys
from importlib import import_module

from pyspark import cloudpickle

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = "import pickle, sys; sys.modules['stocktally'] = None; pickle.load(sys.stdin.buffer)"
# Functions and classes that each operator module uses on executors.
EXECUTOR_DEFINITIONS = {
    "chat": ["ChatTemplate"],
    "chat_audit": ["_lists", "_reading", "_per_conversation"],
    "decontamination": ["BenchmarkBlock"],
    "extraction": ["_parse", "_difference", "KeyRanges"],
    "jaccard": ["JaccardSettings", "_multiply"],
    "packing": ["PackingSettings", "Encoder", "_encode"],
    "quality": ["QualityModel", "Network", "Lexicon"],
    "range_join": ["RangeJoinSettings", "_home_and_visits", "_join_tile"],
    "toxicity": ["ToxicityModel", "ToxicitySettings"],
}


def test_executor_code_unpickles_without_package_installed():
    modules = {
        import_module(f"stocktally.llm.{module}"): names
        for module, names in EXECUTOR_DEFINITIONS.items()
    }
    definitions = [
        getattr(module, name) for module, names in modules.items() for name in names
    ]
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT],
        input=cloudpickle.dumps(definitions),
        check=True,
    )
