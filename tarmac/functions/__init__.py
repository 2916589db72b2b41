"""Column expressions, all JVM-side built-ins (no Python per row)."""

from tarmac.functions.casts import to_float32, to_int32, typed_value
from tarmac.functions.json import decode_wire, wire_struct
from tarmac.functions.text import cut_to_width, fits_width, gauge_label, utf8_text

__all__ = [
    "to_float32", "to_int32", "typed_value",
    "decode_wire", "wire_struct",
    "cut_to_width", "fits_width", "gauge_label", "utf8_text",
]
