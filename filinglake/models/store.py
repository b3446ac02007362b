"""Save and load trained models in timestamped directories under the lake's ``models/NAME``."""

import json
from datetime import UTC, datetime

from pyspark.ml.util import MLReadable, MLWritable

from filinglake.sources.files import literal
from filinglake.sources.lake import Lake


def save(lake: Lake, name: str, model: MLWritable | None, **metadata) -> None:
    """Save a model, or record that none could be trained. The model card is written last as the commit marker."""
    version_dir = f"{lake.output}/models/{name}/{datetime.now(UTC):%Y%m%d%H%M%S%f}"
    if model is not None:
        model.write().session(lake.spark).save(f"{version_dir}/model")
    lake.files.write_text(
        f"{version_dir}/card.json",
        json.dumps({"is_trained": model is not None, **metadata}),
    )


def load(
    lake: Lake, name: str, model_class: type[MLReadable]
) -> tuple[MLReadable | None, dict]:
    """Load the most recently saved model and the metadata from its model card."""
    card_paths = [
        path
        for folder in lake.folders
        for path in lake.files.glob(f"{literal(folder)}/models/{name}/*/card.json")
    ]
    if not card_paths:
        raise FileNotFoundError(f"no {name} model has been trained yet")
    metadata = json.loads(lake.files.read_text(card_paths[-1]))
    return (
        model_class.load(card_paths[-1].removesuffix("card.json") + "model")
        if metadata["is_trained"]
        else None
    ), metadata
