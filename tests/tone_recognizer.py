"""A recognizer for the round-trip test: reads text back from tone-coded audio.

Each UTF-8 byte of a segment's text is two 5 ms symbols (high nibble first); nibble n is a sine
at 200 * (n + 2) Hz. This inspects the waveform, so a wrong channel, rate or offset fails the
test. It is not speech recognition.
"""

import numpy as np

SYMBOL_S = 0.005
THRESHOLD = 0.05


class ToneRecognizer:
    def __init__(self, spec):
        self.sample_rate = spec.sample_rate

    def transcribe(self, waveform):
        frame = int(round(self.sample_rate * SYMBOL_S))
        n = len(waveform) // frame
        frames = np.asarray(waveform[: n * frame], dtype=np.float64).reshape(n, frame)
        active = np.sqrt((frames * frames).mean(axis=1)) > THRESHOLD
        runs, first = [], None
        for i, on in enumerate(active):
            if on and first is None:
                first = i
            if not on and first is not None:
                runs.append((first, i))
                first = None
        if first is not None:
            runs.append((first, n))
        segments = []
        for a, b in runs:
            spectra = np.abs(np.fft.rfft(frames[a:b], axis=1))
            nibbles = np.argmax(spectra[:, 2:18], axis=1)
            data = bytes(int(hi) * 16 + int(lo) for hi, lo in zip(nibbles[0::2], nibbles[1::2]))
            segments.append(dict(id=len(segments), seek=0, start=a * SYMBOL_S, end=b * SYMBOL_S,
                                 text=data.decode("utf-8", errors="replace"), tokens=list(data), temperature=0.0,
                                 avg_logprob=0.0, compression_ratio=1.0, no_speech_prob=0.0))
        return {"text": " ".join(s["text"] for s in segments), "segments": segments, "language": "und"}


class CountingRecognizer(ToneRecognizer):
    """The tone recognizer that also appends one line per call to the file named by ``spec.uri``."""

    def __init__(self, spec):
        super().__init__(spec)
        self.log = spec.uri

    def transcribe(self, waveform):
        with open(self.log, "a") as fh:
            fh.write(f"{len(waveform)}\n")
        return super().transcribe(waveform)
