"""Trained models: scoring, and saving to / loading from a model folder by name.

A saved model is a version in a folder of its name, holding ``manifest.json`` (cleaning medians,
preprocessing, boosted trees, parameters, metrics, data fingerprint), the
high-traffic zone set and, for the linear model, its coefficients and the table of category effects. Scoring
repeats the training-time feature steps with the saved zones and medians.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import CleaningModel
from ..operators.storage import broadcast_if_small
from ..schemas import MODEL_NAMES
from ..sources.fs import path_exists, read_text, write_text
from ..sources.zone_store import load_zone_set, save_zone_set
from .preprocess import Preprocessor


def model_path(registry: str, name: str) -> str:
    return f"{registry.rstrip('/')}/{name}"
