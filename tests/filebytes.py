"""Build waveform file bytes from the format layouts, independently of the decoders."""

from __future__ import annotations

import struct


def sac_bytes(samples, delta=0.01, b=0.0, ref=(2010, 32, 1, 2, 3, 456), station="STA1", network="XX",
              stla=12.5, stlo=-45.25, evdp=10.0, mag=-12345.0, users=(-12345.0,) * 4, order="<", version=6,
              npts=None):
    """A SAC file: 70 floats, 40 ints, 192 bytes of text, then float32 samples."""
    floats = [-12345.0] * 70
    floats[0], floats[5] = delta, b
    floats[31], floats[32], floats[38], floats[39] = stla, stlo, evdp, mag
    floats[40:44] = list(users)
    ints = [-12345] * 40
    ints[0:6] = list(ref)
    ints[6] = version
    ints[9] = len(samples) if npts is None else npts
    text = bytearray(b" " * 192)
    text[0:8] = station.ljust(8).encode()
    text[168:176] = network.ljust(8).encode()
    head = struct.pack(order + "70f", *floats) + struct.pack(order + "40i", *ints) + bytes(text)
    assert len(head) == 632
    return head + struct.pack(order + f"{len(samples)}f", *samples)


def mseed_record(samples, start=(2011, 100, 5, 6, 7, 1234), rate=(20, 1), codes=("NT", "STA", "00", "BHZ"),
                 encoding=3, reclen_exp=9, seq=1, quality=b"D", header_order=">", data_order=1):
    """One miniSEED data record with blockette 1000 at byte 48 and data at byte 64."""
    net, sta, loc, cha = codes
    fmt = {1: "h", 3: "i", 4: "f", 5: "d"}[encoding]
    body_order = ">" if data_order == 1 else "<"
    data = struct.pack(body_order + f"{len(samples)}{fmt}", *samples)
    head = (f"{seq:06d}".encode() + quality + b" " + sta.ljust(5).encode() + loc.ljust(2).encode()
            + cha.ljust(3).encode() + net.ljust(2).encode())
    year, jday, hour, minute, sec, frac = start
    head += struct.pack(header_order + "HHBBBBH", year, jday, hour, minute, sec, 0, frac)
    head += struct.pack(header_order + "Hhh", len(samples), rate[0], rate[1])
    head += struct.pack(header_order + "BBBBiHH", 0, 0, 0, 1, 0, 64, 48)
    assert len(head) == 48
    blk = struct.pack(header_order + "HH", 1000, 0) + bytes([encoding, data_order, reclen_exp, 0])
    rec = head + blk + b"\x00" * 8 + data
    size = 1 << reclen_exp
    assert len(rec) <= size
    return rec + b"\x00" * (size - len(rec))
