"""Models fitted on historical visits during a stream's first run and reused on later runs.

The historical data may grow between runs. Refitting would require a full scan each time and
would mix results from different models in the same output table.
"""

from __future__ import annotations

from stopcast.models.linear import LinearModel
from stopcast.operators.scaling import Scaler
from stopcast.plans.forecasts import fit_baseline
from stopcast.schema import MODEL_FEATURES
from stopcast.sources.outputs import OutputFolder
from stopcast.sources.tables import PAST_VISITS, read_table


def load_or_fit_baseline(tables: str, output: OutputFolder) -> LinearModel:
    """Load the linear baseline from ``baseline.json``, fitting and saving it on the first run."""

    def fit() -> dict:
        return fit_baseline(read_table(output.spark, tables, PAST_VISITS)).to_dict()

    return LinearModel.from_dict(output.json_of_first_run("baseline", fit))


def load_or_fit_scaler(tables: str, output: OutputFolder) -> Scaler:
    """Load or fit the six features' means and standard deviations, saved as ``scaler.json``."""

    def fit() -> dict:
        return Scaler.fit(
            read_table(output.spark, tables, PAST_VISITS), MODEL_FEATURES
        ).to_dict()

    return Scaler.from_dict(output.json_of_first_run("scaler", fit))
