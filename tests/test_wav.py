"""WAV reading and writing, checked against files built here byte by byte."""

import struct

import numpy as np
import pytest

from callscribe.functions import wav
from callscribe.functions.resample import output_frames, resample


def riff(fmt_tag, channels, rate, bits, data, extra_chunks=b"", extensible=False, declared=None):
    block = channels * bits // 8
    if extensible:
        fmt_body = struct.pack("<HHIIHH", 0xFFFE, channels, rate, rate * block, block, bits)
        fmt_body += struct.pack("<HHI", 22, bits, 3) + struct.pack("<H", fmt_tag) + b"\x00" * 14
    else:
        fmt_body = struct.pack("<HHIIHH", fmt_tag, channels, rate, rate * block, block, bits)
    fmt = b"fmt " + struct.pack("<I", len(fmt_body)) + fmt_body
    size = len(data) if declared is None else declared
    body = b"WAVE" + fmt + extra_chunks + b"data" + struct.pack("<I", size) + data
    return b"RIFF" + struct.pack("<I", len(body)) + body


def test_pcm16_stereo_round_trip():
    s = np.array([[1, -2], [300, -32768], [32767, 0]], dtype=np.int16)
    buf = wav.encode_pcm16(s, 8000)
    info = wav.parse_header(buf)
    assert (info.codec, info.sample_rate, info.channels, info.frames, info.truncated) == ("pcm_s16", 8000, 2, 3, False)
    assert np.array_equal(wav.samples16(buf, info), s.astype(np.int32))


def test_codings_to_16_bit():
    u8 = riff(1, 1, 8000, 8, bytes([0, 128, 255]))
    assert wav.samples16(u8, wav.parse_header(u8))[:, 0].tolist() == [-32768, 0, 32512]
    s24 = riff(1, 1, 48000, 24, bytes([0xFF, 0xFF, 0xFF, 0x00, 0x01, 0x00]))
    assert wav.samples16(s24, wav.parse_header(s24))[:, 0].tolist() == [-1, 1]
    s32 = riff(1, 1, 16000, 32, struct.pack("<ii", -1, 0x7FFFFFFF))
    assert wav.samples16(s32, wav.parse_header(s32))[:, 0].tolist() == [-1, 32767]
    f32 = riff(3, 1, 16000, 32, struct.pack("<fff", 0.5, -1.5, 1.0))
    assert wav.samples16(f32, wav.parse_header(f32))[:, 0].tolist() == [16384, -32768, 32767]


def test_g711_tables():
    # Well-known G.711 decoder outputs.
    assert wav.MULAW_TO_16[0x00] == -32124 and wav.MULAW_TO_16[0x80] == 32124
    assert wav.MULAW_TO_16[0xFF] == 0 and wav.MULAW_TO_16[0x7F] == 0
    assert wav.ALAW_TO_16[0xD5] == 8 and wav.ALAW_TO_16[0x55] == -8
    assert wav.ALAW_TO_16[0xAA] == 32256 and wav.ALAW_TO_16[0x2A] == -32256
    mu = riff(7, 1, 8000, 8, bytes([0x00, 0xFF]))
    assert wav.parse_header(mu).codec == "mulaw"
    assert wav.samples16(mu, wav.parse_header(mu))[:, 0].tolist() == [-32124, 0]


def test_extensible_and_extra_chunks_and_truncation():
    data = struct.pack("<hhhh", 1, 2, 3, 4)
    ext = riff(1, 2, 16000, 16, data, extra_chunks=b"LIST" + struct.pack("<I", 3) + b"abc\x00", extensible=True)
    info = wav.parse_header(ext)
    assert (info.codec, info.channels, info.frames) == ("pcm_s16", 2, 2)
    cut = riff(1, 2, 8000, 16, data, declared=100)
    info = wav.parse_header(cut)
    assert info.truncated and info.frames == 2
    odd = riff(1, 1, 8000, 16, data + b"\x07")
    assert wav.parse_header(odd).frames == 4


@pytest.mark.parametrize(
    "buf",
    [b"", b"RIFF\x00\x00", b"hello, a text note", b"RIFF\x24\x00\x00\x00WAVEfmt \x10\x00\x00\x00",
     b"\x00\x00\x00\x18ftypM4A ", bytes(range(256))],
)
def test_undecodable(buf):
    assert isinstance(wav.parse_header(buf), str)


def test_header_prefix_needs_more():
    data = struct.pack("<h", 5) * 10
    junk = b"JUNK" + struct.pack("<I", 70000) + b"\x00" * 70000
    buf = riff(1, 1, 8000, 16, data, extra_chunks=junk)
    assert wav.parse_header(buf[:65536], len(buf)) == wav.NEED_MORE
    assert wav.parse_header(buf).frames == 10


def test_trims_add_up_and_keep_coding():
    rng = np.random.default_rng(1)
    raw = rng.integers(0, 256, size=3000, dtype=np.uint8).tobytes()
    src = riff(7, 2, 8000, 8, raw)
    info = wav.parse_header(src)
    once = wav.trim_frames(src, info, 700)
    twice = wav.trim_frames(wav.trim_frames(src, info, 300), wav.parse_header(wav.trim_frames(src, info, 300)), 400)
    assert once == twice
    out = wav.parse_header(once)
    assert out.codec == "mulaw" and out.frames == info.frames - 700
    assert np.array_equal(wav.samples16(once, out), wav.samples16(src, info)[700:])
    past = wav.trim_frames(src, info, 10**6)
    assert wav.parse_header(past).frames == 0


def test_resample_sine_against_ideal():
    src, dst = 8000, 16000
    t = np.arange(8000) / src
    x = 10000 * np.sin(2 * np.pi * 440 * t)
    y = resample(x, src, dst)
    assert len(y) == output_frames(len(x), src, dst) == 16000
    ideal = 10000 * np.sin(2 * np.pi * 440 * np.arange(len(y)) / dst)
    inner = slice(int(0.02 * dst), len(y) - int(0.02 * dst))
    assert np.sqrt(np.mean((y[inner] - ideal[inner]) ** 2)) / 32768 < 0.01


def test_resample_down_and_length():
    x = np.sin(2 * np.pi * 1000 * np.arange(44100) / 44100) * 8000
    y = resample(x, 44100, 16000)
    assert len(y) == output_frames(44100, 44100, 16000) == 16000
    ideal = np.sin(2 * np.pi * 1000 * np.arange(len(y)) / 16000) * 8000
    inner = slice(320, len(y) - 320)
    assert np.sqrt(np.mean((y[inner] - ideal[inner]) ** 2)) / 32768 < 0.01
    assert np.array_equal(resample(x, 16000, 16000), x)


def test_polyphase_path_equals_general_path(monkeypatch):
    import callscribe.functions.resample as r

    x = np.random.default_rng(3).standard_normal(3 * 8000 + 11) * 5000
    for src, dst in [(8000, 16000), (48000, 16000), (24000, 16000), (16000, 8000)]:
        fast = r.resample(x, src, dst)
        monkeypatch.setattr(r, "MAX_POLYPHASE_CALLS", 0)
        general = r.resample(x, src, dst)
        monkeypatch.setattr(r, "MAX_POLYPHASE_CALLS", 64)
        assert len(fast) == len(general)
        assert np.max(np.abs(fast - general)) < 0.05
