"""RIFF/WAVE reading and writing with numpy: the per-file helper behind the audio operators.

Chunks are walked by their declared sizes (odd sizes padded), so headers longer than 44 bytes,
``LIST``/``fact`` chunks and ``WAVE_FORMAT_EXTENSIBLE`` all work. Supported codings: unsigned
8-bit, signed 16/24/32-bit integer PCM, 32-bit float, mu-law and A-law (G.711).
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

# WAVE format tags.
FORMAT_PCM = 0x0001
FORMAT_FLOAT = 0x0003
FORMAT_ALAW = 0x0006
FORMAT_MULAW = 0x0007
FORMAT_EXTENSIBLE = 0xFFFE

NEED_MORE = "header extends past the bytes given"


@dataclass(frozen=True)
class WavInfo:
    codec: str
    sample_rate: int
    channels: int
    bits_per_sample: int
    data_offset: int
    data_declared: int
    data_present: int
    fmt_body: bytes

    @property
    def frame_bytes(self) -> int:
        return self.channels * self.bits_per_sample // 8

    @property
    def frames(self) -> int:
        return self.data_present // self.frame_bytes

    @property
    def truncated(self) -> bool:
        return self.data_declared > self.data_present

    @property
    def duration_s(self) -> float:
        return self.frames / self.sample_rate


def _codec(tag: int, bits: int) -> str | None:
    if tag == FORMAT_PCM:
        return {8: "pcm_u8", 16: "pcm_s16", 24: "pcm_s24", 32: "pcm_s32"}.get(bits)
    if tag == FORMAT_FLOAT and bits == 32:
        return "float32"
    if tag == FORMAT_MULAW and bits == 8:
        return "mulaw"
    if tag == FORMAT_ALAW and bits == 8:
        return "alaw"
    return None


def parse_header(buf: bytes, total_length: int | None = None) -> WavInfo | str:
    """Read the header of a WAV file; return its description or the reason it is not decodable.

    ``buf`` may be only the beginning of the file when ``total_length`` gives the file's size;
    if the header does not end within ``buf`` the result is :data:`NEED_MORE`.
    """
    size = len(buf) if total_length is None else total_length
    partial = len(buf) < size
    if size == 0:
        return "empty file"
    if len(buf) < 12:
        return NEED_MORE if partial else "too short for a RIFF header"
    if buf[0:4] != b"RIFF" or buf[8:12] != b"WAVE":
        return "not a RIFF/WAVE file"
    offset = 12
    fmt: tuple | None = None
    while True:
        if offset + 8 > len(buf):
            if partial and offset + 8 <= size:
                return NEED_MORE
            return "header cut short" if fmt is None else "no data chunk"
        chunk_id = buf[offset : offset + 4]
        chunk_size = struct.unpack_from("<I", buf, offset + 4)[0]
        body = offset + 8
        if chunk_id == b"fmt ":
            if body + 16 > len(buf):
                return NEED_MORE if partial and body + 16 <= size else "header cut short"
            fmt_len = min(chunk_size, len(buf) - body)
            if partial and body + chunk_size > len(buf) and body + chunk_size <= size:
                return NEED_MORE
            fmt_body = bytes(buf[body : body + fmt_len])
            tag, channels, rate, _byte_rate, _align, bits = struct.unpack_from("<HHIIHH", fmt_body, 0)
            if tag == FORMAT_EXTENSIBLE:
                if len(fmt_body) < 26:
                    return "extensible header cut short"
                tag = struct.unpack_from("<H", fmt_body, 24)[0]
            codec = _codec(tag, bits)
            if codec is None:
                return f"unsupported coding (format {tag}, {bits} bits)"
            if channels < 1 or rate < 1:
                return "invalid channel count or rate"
            fmt = (codec, rate, channels, bits, fmt_body)
        elif chunk_id == b"data":
            if fmt is None:
                return "data chunk before fmt chunk"
            present = max(0, min(chunk_size, size - body))
            codec, rate, channels, bits, fmt_body = fmt
            return WavInfo(codec, rate, channels, bits, body, chunk_size, present, fmt_body)
        offset = body + chunk_size + (chunk_size & 1)


# G.711 expansion to 16-bit linear values (ITU-T G.711 decoding rule).
def _mulaw_table() -> np.ndarray:
    u = ~np.arange(256, dtype=np.int32) & 0xFF
    exponent = (u >> 4) & 0x07
    mantissa = u & 0x0F
    magnitude = (((mantissa << 3) + 0x84) << exponent) - 0x84
    return np.where(u & 0x80, -magnitude, magnitude).astype(np.int32)


def _alaw_table() -> np.ndarray:
    a = np.arange(256, dtype=np.int32) ^ 0x55
    exponent = (a >> 4) & 0x07
    mantissa = a & 0x0F
    magnitude = np.where(exponent == 0, (mantissa << 4) + 8, ((mantissa << 4) + 0x108) << np.maximum(exponent - 1, 0))
    return np.where(a & 0x80, magnitude, -magnitude).astype(np.int32)


MULAW_TO_16 = _mulaw_table()
ALAW_TO_16 = _alaw_table()


def _raw(buf: bytes, info: WavInfo) -> bytes:
    start = info.data_offset
    return buf[start : start + info.frames * info.frame_bytes]


def _s24(raw: bytes) -> np.ndarray:
    b = np.frombuffer(raw, dtype=np.uint8).reshape(-1, 3).astype(np.int32)
    v = b[:, 0] | (b[:, 1] << 8) | (b[:, 2] << 16)
    return np.where(v & 0x800000, v - (1 << 24), v)


def samples16(buf: bytes, info: WavInfo) -> np.ndarray:
    """Samples as 16-bit values (int32 array, frames x channels).

    u8 becomes (b - 128) * 256; 24 and 32-bit are shifted down (floor); float is
    round(x * 32768) clipped; G.711 is expanded by its tables.
    """
    raw = _raw(buf, info)
    codec = info.codec
    if codec == "pcm_u8":
        v = (np.frombuffer(raw, dtype=np.uint8).astype(np.int32) - 128) * 256
    elif codec == "pcm_s16":
        v = np.frombuffer(raw, dtype="<i2").astype(np.int32)
    elif codec == "pcm_s24":
        v = _s24(raw) >> 8
    elif codec == "pcm_s32":
        v = np.frombuffer(raw, dtype="<i4").astype(np.int64) >> 16
        v = v.astype(np.int32)
    elif codec == "float32":
        x = np.frombuffer(raw, dtype="<f4").astype(np.float64)
        x = np.nan_to_num(x, nan=0.0, posinf=1.0, neginf=-1.0)
        v = np.clip(np.round(x * 32768.0), -32768, 32767).astype(np.int32)
    elif codec == "mulaw":
        v = MULAW_TO_16[np.frombuffer(raw, dtype=np.uint8)]
    elif codec == "alaw":
        v = ALAW_TO_16[np.frombuffer(raw, dtype=np.uint8)]
    else:
        raise ValueError(f"unsupported codec {codec}")
    return v.reshape(-1, info.channels)


def samples_full_scale(buf: bytes, info: WavInfo) -> np.ndarray:
    """Samples in full-scale units (float64, frames x channels), at the coding's own precision."""
    raw = _raw(buf, info)
    codec = info.codec
    if codec == "pcm_u8":
        x = (np.frombuffer(raw, dtype=np.uint8).astype(np.float64) - 128.0) / 128.0
    elif codec == "pcm_s16":
        x = np.frombuffer(raw, dtype="<i2").astype(np.float64) / 32768.0
    elif codec == "pcm_s24":
        x = _s24(raw).astype(np.float64) / float(1 << 23)
    elif codec == "pcm_s32":
        x = np.frombuffer(raw, dtype="<i4").astype(np.float64) / float(1 << 31)
    elif codec == "float32":
        x = np.frombuffer(raw, dtype="<f4").astype(np.float64)
    elif codec == "mulaw":
        x = MULAW_TO_16[np.frombuffer(raw, dtype=np.uint8)].astype(np.float64) / 32768.0
    elif codec == "alaw":
        x = ALAW_TO_16[np.frombuffer(raw, dtype=np.uint8)].astype(np.float64) / 32768.0
    else:
        raise ValueError(f"unsupported codec {codec}")
    return x.reshape(-1, info.channels)


def channel_index(info: WavInfo, channel: str) -> int:
    """Column of ``left`` (channel 1) or ``right`` (channel 2); a mono file's channel serves both."""
    if channel == "left":
        return 0
    if channel == "right":
        return 1 if info.channels >= 2 else 0
    raise ValueError(f"channel must be 'left' or 'right', got {channel!r}")


def encode_pcm16(samples: np.ndarray, sample_rate: int) -> bytes:
    """A plain 16-bit PCM WAV file of ``samples`` (frames, or frames x channels)."""
    s = np.asarray(samples)
    if s.ndim == 1:
        s = s[:, None]
    channels = s.shape[1]
    data = np.clip(s, -32768, 32767).astype("<i2").tobytes()
    block = channels * 2
    header = b"RIFF" + struct.pack("<I", 36 + len(data)) + b"WAVE"
    fmt = b"fmt " + struct.pack("<IHHIIHH", 16, FORMAT_PCM, channels, sample_rate, sample_rate * block, block, 16)
    return header + fmt + b"data" + struct.pack("<I", len(data)) + data


def encode_same_coding(info: WavInfo, raw: bytes) -> bytes:
    """A WAV file in ``info``'s coding (its ``fmt`` chunk kept as is) holding ``raw`` sample bytes."""
    fmt = b"fmt " + struct.pack("<I", len(info.fmt_body)) + info.fmt_body + (b"\x00" if len(info.fmt_body) & 1 else b"")
    data = b"data" + struct.pack("<I", len(raw)) + raw + (b"\x00" if len(raw) & 1 else b"")
    body = b"WAVE" + fmt + data
    return b"RIFF" + struct.pack("<I", len(body)) + body


def trim_frames(buf: bytes, info: WavInfo, start_frame: int) -> bytes:
    """The file from frame ``start_frame`` on, all channels, same coding."""
    raw = _raw(buf, info)
    skip = min(max(start_frame, 0), info.frames) * info.frame_bytes
    return encode_same_coding(info, raw[skip:])
