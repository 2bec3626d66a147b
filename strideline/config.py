"""Parameters of the signal chain and the model, with their defaults."""

from __future__ import annotations

from dataclasses import dataclass


# Channel and statistic names; the model's feature vector is channel-major in this order.
CHANNELS = ("ax", "ay", "az", "magnitude")
STATISTICS = ("mean", "median", "std", "var", "max", "min", "range", "rms", "skew", "kurtosis")
FEATURE_NAMES = tuple(f"{c}_{s}" for c in CHANNELS for s in STATISTICS)

# Class codes and their names.
CLASS_NAMES = {0: "walking", 1: "jumping"}
REPORT_NAMES = {0: "Walking", 1: "Jumping"}

SPLITS = ("train", "val", "test")

# Probability clipping used by log loss: machine epsilon of a double.
PROB_EPS = 2.220446049250313e-16


@dataclass(frozen=True)
class SignalParams:
    """Preprocessing and windowing parameters.

    ``block_samples`` bounds how many consecutive samples of one recording a
    single task handles; longer recordings are processed as several blocks that
    overlap by ``halo_samples`` so that no recording, however long, lands in one
    task.  ``halo_samples`` must cover the decay of the high-pass filter's
    slowest pole (radius about 0.994): 6,000 samples shrink a transient by 1e-15.
    """

    sample_rate_hz: float = 100.0
    smoothing_width: int = 5
    highpass_cutoff_hz: float = 0.25
    highpass_order: int = 4
    window_samples: int = 500
    block_samples: int = 1 << 18
    halo_samples: int = 6000

    @property
    def min_filter_samples(self) -> int:
        """Recordings must be longer than the reflection padding of the filter."""
        return 3 * (self.highpass_order + 1)

    @property
    def window_seconds(self) -> int:
        return int(round(self.window_samples / self.sample_rate_hz))


@dataclass(frozen=True)
class SplitParams:
    seed: int = 42
    train_end: float = 0.8
    val_end: float = 0.9


@dataclass(frozen=True)
class ModelParams:
    reg_param: float = 1e-4
    epochs: int = 12
    step_size: float = 0.1
    max_iter: int = 500
    tol: float = 1e-7
    gradient_tolerance: float = 1e-5


DEFAULT_SIGNAL = SignalParams()
DEFAULT_SPLIT = SplitParams()
DEFAULT_MODEL = ModelParams()
