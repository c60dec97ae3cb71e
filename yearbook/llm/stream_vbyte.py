"""Variable-byte encoding of 32-bit integers in one to four bytes each, with the lengths in a separate stream.

Each control byte holds the lengths of four integers, two bits each starting at the least significant, and the data
stream holds their little-endian bytes (Lemire, Kurz and Rupp, "Stream VByte", 2018). A lookup table marks, for each
of the 256 control bytes, which of the group's 16 bytes are stored, so both encoding and decoding are branchless.
"""

import numpy as np

GROUP = 4

_SHIFTS = 2 * np.arange(GROUP, dtype=np.uint8)
_EXTRA_BYTES = np.arange(256)[:, None] >> _SHIFTS & 3
_STORED_BYTES = (np.arange(4) <= _EXTRA_BYTES[:, :, None]).reshape(256, 4 * GROUP)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as control bytes and data bytes. The input length must be a multiple of `GROUP`."""
    values = np.ascontiguousarray(values, "<u4")
    extra_bytes = sum((values >= 256**size).view(np.uint8) for size in (1, 2, 3))
    control = sum(extra_bytes[i::GROUP] << shift for i, shift in enumerate(_SHIFTS))
    return control, values.view(np.uint8)[_stored_byte_indices(control)]


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the output of `encode` back into integers."""
    values = np.zeros(GROUP * len(control), "<u4")
    values.view(np.uint8)[_stored_byte_indices(control)] = data
    return values


def data_sizes(control: np.ndarray) -> np.ndarray:
    """Return the number of data bytes for each control byte."""
    return _STORED_BYTES.sum(axis=1).take(control)


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTES.take(control, axis=0))
