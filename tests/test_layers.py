"""Test that each package layer imports only from itself or lower layers."""

import ast
from pathlib import Path

import pytest

import rowmend

# Ordered from lowest to highest layer.
LAYERS = (
    "session",
    "steps",
    "functions",
    "sources",
    "operators",
    "plans",
    "models",
    "jobs",
    "streaming",
    "queries",
)


def get_imported_layers(path: Path) -> set[str]:
    modules = [
        node.module
        for node in ast.walk(ast.parse(path.read_text("utf-8")))
        if isinstance(node, ast.ImportFrom)
    ]
    return {module.split(".")[1] for module in modules if module.startswith("rowmend.")}


@pytest.mark.parametrize("layer", LAYERS)
def test_layer_does_not_import_higher_layers(layer):
    root = Path(rowmend.__file__).parent
    paths = [*root.glob(f"{layer}.py"), *root.glob(f"{layer}/*.py")]
    assert paths
    allowed = set(LAYERS[: LAYERS.index(layer) + 1])
    assert {
        path.name: violations
        for path in paths
        if (violations := get_imported_layers(path) - allowed)
    } == {}
