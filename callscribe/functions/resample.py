"""Band-limited resampling by a Kaiser-windowed sinc kernel, evaluated polyphase in numpy.

Output sample n sits exactly at input time n * src / dst (no delay), and the output holds
ceil(frames * dst / src) frames. The kernel cuts off at the lower of the two Nyquist rates.
"""

from __future__ import annotations

import math

import numpy as np

ZERO_CROSSINGS = 32
KAISER_BETA = 9.0
BLOCK = 8192
# Rate pairs whose reduced ratio L/M has L * M up to this are computed as L * M correlations.
MAX_POLYPHASE_CALLS = 64


def output_frames(frames: int, src: int, dst: int) -> int:
    """Frames after resampling ``frames`` from ``src`` to ``dst`` Hz: ceil(frames * dst / src)."""
    return -(-frames * dst // src)


def _phase_table(src: int, dst: int) -> tuple[np.ndarray, int, int, int]:
    g = math.gcd(src, dst)
    up, down = dst // g, src // g  # output n maps to input n * down / up
    ratio = min(1.0, dst / src)
    half = int(math.ceil(ZERO_CROSSINGS / ratio))
    offsets = np.arange(-half + 1, half + 1)  # input taps relative to floor(t)
    fracs = np.arange(up) / up
    u = fracs[:, None] - offsets[None, :]  # distance from tap to the output time
    window = np.i0(KAISER_BETA * np.sqrt(np.clip(1.0 - (u / half) ** 2, 0.0, 1.0))) / np.i0(KAISER_BETA)
    table = ratio * np.sinc(ratio * u) * window
    return table, up, down, half


def resample(x: np.ndarray, src: int, dst: int) -> np.ndarray:
    """Resample ``x`` (frames, or frames x channels) from ``src`` to ``dst`` Hz, as float64."""
    x = np.asarray(x, dtype=np.float64)
    if src == dst:
        return x.copy()
    mono = x.ndim == 1
    if mono:
        x = x[:, None]
    frames, channels = x.shape
    n_out = output_frames(frames, src, dst)
    table, up, down, half = _phase_table(src, dst)
    taps = table.shape[1]
    padded = np.zeros((frames + 2 * half + 1, channels))
    padded[half : half + frames] = x
    out = np.empty((n_out, channels))
    if up * down <= MAX_POLYPHASE_CALLS:
        for c in range(channels):
            out[:, c] = _polyphase(padded[:, c], table, up, down, n_out)
        return out[:, 0] if mono else out
    # The general path gathers a block of taps per output; float32 halves its memory traffic
    # and stays far below one 16-bit step of error.
    padded32 = padded.astype(np.float32)
    table32 = table.astype(np.float32)
    tap_range = np.arange(taps)
    for first in range(0, n_out, BLOCK):
        n = np.arange(first, min(first + BLOCK, n_out))
        base = (n * down) // up
        phase = (n * down) % up
        # padded index of input tap j for output n: base - half + 1 + j, shifted by half padding
        idx = base[:, None] + 1 + tap_range[None, :]
        weights = table32[phase]
        for c in range(channels):
            out[first : first + len(n), c] = np.einsum("ij,ij->i", padded32[idx, c], weights)
    return out[:, 0] if mono else out


def _polyphase(padded: np.ndarray, table: np.ndarray, up: int, down: int, n_out: int) -> np.ndarray:
    """The same sums as the general path, as ``up * down`` correlations evaluated in C.

    Output n = q * up + r reads input taps q * down + floor(r * down / up) + 1 + j with the
    kernel of phase (r * down) % up. Splitting j by its residue modulo ``down`` turns each
    strided sum into a plain correlation of a decimated input with a decimated kernel.
    """
    y = np.zeros(n_out)
    taps = table.shape[1]
    for r in range(min(up, n_out)):
        count = (n_out - r + up - 1) // up
        offset = (r * down) // up + 1
        w = table[(r * down) % up]
        acc = np.zeros(count)
        for p in range(min(down, taps)):
            a = padded[offset + p :: down]
            k = w[p::down]
            full = np.correlate(a, k, mode="valid")
            acc += full[:count]
        y[r::up] = acc
    return y
