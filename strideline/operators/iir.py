"""Zero-phase Butterworth high-pass filtering of one signal with NumPy.

The filter is designed with the bilinear transform as cascaded second-order
sections.  Running it is a convolution with the cascade's impulse response,
truncated where the response has decayed below double precision, and done with
the FFT, so a block of a million samples costs a few FFTs rather than a Python
loop per sample.
"""

from __future__ import annotations

import math

import numpy as np

_RESPONSES: dict[tuple, np.ndarray] = {}


def butter_highpass_sections(cutoff_hz: float, rate_hz: float, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Second-order (and for odd orders one first-order) sections ``(b, a)``."""
    k = math.tan(math.pi * cutoff_hz / rate_hz)
    sections = []
    for j in range(order // 2):
        q = 2.0 * math.sin(math.pi * (2 * j + 1) / (2.0 * order))
        d = 1.0 + q * k + k * k
        b = np.array([1.0, -2.0, 1.0]) / d
        a = np.array([1.0, 2.0 * (k * k - 1.0) / d, (1.0 - q * k + k * k) / d])
        sections.append((b, a))
    if order % 2:
        b = np.array([1.0, -1.0]) / (1.0 + k)
        a = np.array([1.0, (k - 1.0) / (k + 1.0)])
        sections.append((b, a))
    return sections


def _run_section(b: np.ndarray, a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Direct-form recursion of one section from a zero state (used on short inputs)."""
    y = np.zeros_like(x)
    nb, na = len(b), len(a)
    for t in range(len(x)):
        acc = 0.0
        for i in range(nb):
            if t - i >= 0:
                acc += b[i] * x[t - i]
        for i in range(1, na):
            if t - i >= 0:
                acc -= a[i] * y[t - i]
        y[t] = acc
    return y


def impulse_response(cutoff_hz: float, rate_hz: float, order: int, tolerance: float = 1e-18) -> np.ndarray:
    """Impulse response of the cascade, cut where its tail is below ``tolerance`` (cached per process)."""
    key = (cutoff_hz, rate_hz, order, tolerance)
    if key not in _RESPONSES:
        _RESPONSES[key] = _impulse_response(cutoff_hz, rate_hz, order, tolerance)
    return _RESPONSES[key]


def _impulse_response(cutoff_hz: float, rate_hz: float, order: int, tolerance: float) -> np.ndarray:
    sections = butter_highpass_sections(cutoff_hz, rate_hz, order)
    radius = 0.0
    for _, a in sections:
        radius = max(radius, float(np.max(np.abs(np.roots(a)))))
    length = int(math.ceil(math.log(tolerance) / math.log(radius))) + 64
    h = np.zeros(length)
    h[0] = 1.0
    for b, a in sections:
        h = _run_section(b, a, h)
    return h


def _filter_from_zero(x: np.ndarray, h: np.ndarray) -> np.ndarray:
    n = len(x)
    size = 1 << int(math.ceil(math.log2(n + len(h))))
    y = np.fft.irfft(np.fft.rfft(x, size) * np.fft.rfft(h, size), size)
    return y[:n]


def filter_steady(x: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Filter forward starting in steady state for the first value.

    The high-pass has zero gain at DC, so this equals filtering ``x - x[0]`` from
    a zero state.
    """
    return _filter_from_zero(x - x[0], h)


def zero_phase(ext: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Forward then backward filtering of an already extended signal."""
    fwd = filter_steady(ext, h)
    back = filter_steady(fwd[::-1], h)
    return back[::-1]


def reflect_pad(x: np.ndarray, pad: int, start: bool, end: bool) -> np.ndarray:
    """Odd reflection of ``pad`` samples at the true ends of a recording."""
    parts = []
    if start:
        parts.append(2.0 * x[0] - x[pad:0:-1])
    parts.append(x)
    if end:
        parts.append(2.0 * x[-1] - x[-2:-pad - 2:-1])
    return np.concatenate(parts)


def filtfilt_highpass(x: np.ndarray, cutoff_hz: float = 0.25, rate_hz: float = 100.0, order: int = 4) -> np.ndarray:
    """Zero-phase high-pass of a whole signal (without adding the mean back)."""
    pad = 3 * (order + 1)
    if len(x) <= pad:
        raise ValueError(f"signal of {len(x)} samples is too short to filter; more than {pad} are needed")
    h = impulse_response(cutoff_hz, rate_hz, order)
    ext = reflect_pad(np.asarray(x, dtype=np.float64), pad, True, True)
    return zero_phase(ext, h)[pad:pad + len(x)]
