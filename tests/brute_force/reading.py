"""Sequential reference parsers for DIS recordings, protobuf recordings and PDF documents."""

import codecs
import math
import re
import struct
import zlib
from collections import defaultdict
from types import SimpleNamespace

KNOWN_TYPES = set(range(1, 70)) - {
    8,
    28,
    30,
    33,
    34,
    35,
    38,
    39,
    42,
    *range(46, 51),
    53,
    64,
    65,
    68,
}


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def bronze_objects(tables):
    return {
        row["object_key"]: row
        for row in tables["lake_objects"]
        if row["bucket_name"] == "bronze"
    }


def read_recordings(tables, suffix):
    """Yield the key and bytes of each readable file with the given suffix, in recording order."""

    def sort_key(key):
        segment_match = re.search(r"_(\d+)\.\w+$", key)
        return int(segment_match[1]) if segment_match else math.inf, key

    objects = bronze_objects(tables)
    for key in sorted(objects, key=sort_key):
        if key.lower().endswith(suffix) and objects[key]["size_bytes"] <= 104_857_600:
            yield key, objects[key]["content"] or b""


def _place(key, offset):
    exercise = key.split("/")[1] if key.startswith("exercises/") else None
    return {
        "key": key,
        "offset": offset,
        "folder": key.rpartition("/")[0],
        "exercise": exercise,
    }


class Frame(SimpleNamespace):
    """A DIS frame or rejected byte range; ``reason`` is None for a valid, complete frame."""

    def get(self, offset, fmt):
        return struct.unpack_from(f">{fmt}", self.raw, offset)

    def id(self, offset):
        return ":".join(map(str, self.get(offset, "3H")))

    def type_at(self, offset):
        return ":".join(map(str, self.get(offset, "BBH4B")))

    def parameter_offsets(self):
        start, count_offset = {1: (144, 19), 67: (72, 19), 3: (104, 101)}[self.raw[2]]
        return range(start, start + 16 * self.get(count_offset, "B")[0], 16)

    def datums(self):
        fixed_count, variable_count = self.get(32, "II")
        pos = 40
        for i in range(fixed_count + variable_count):
            datum_id, value_or_length = self.get(pos, "II")
            size = 0 if i < fixed_count else math.ceil(value_or_length / 64) * 8
            (data,) = self.get(pos + 8, f"{size}s")
            if i < fixed_count:
                yield "fixed", datum_id, value_or_length, None, None
            else:
                yield "variable", datum_id, None, value_or_length, data[
                    : value_or_length // 8
                ].hex()
            pos += 8 + size

    def systems(self):
        pos = 28
        for _ in range(self.get(25, "B2x")[0]):
            beam_count, *system = self.get(pos, "xB2xHB13x")
            pos, beams = pos + 20, []
            for _ in range(beam_count):
                *beam, target_count = self.get(pos, "xB2xf4x3f20xBB6x")
                self.get(pos + 52, f"{8 * target_count}x")
                beams.append(
                    (*beam, [self.id(pos + 52 + 8 * i) for i in range(target_count)])
                )
                pos += 52 + 8 * target_count
            yield system, beams

    def is_whole(self):
        try:
            if self.pdu_type in (1, 3, 67):
                return len(self.raw) >= self.parameter_offsets().stop
            if self.pdu_type == 26:
                return len(self.raw) >= 32 + self.get(28, "H")[0] // 8
            if self.pdu_type in (19, 23):
                list(self.datums() if self.pdu_type == 19 else self.systems())
        except struct.error:
            return False
        return len(self.raw) >= {2: 96, 4: 60, 25: 104}.get(self.pdu_type, 0)

    @property
    def pdu_type(self):
        return self.raw[2]

    @property
    def timestamp(self):
        return self.get(4, "I")[0]

    @property
    def clock(self):
        return (
            self.timestamp * 3_600_000 // (2**31 - 1)
            if self.timestamp < 2**31
            else None
        )

    @property
    def location(self):
        return self.get({2: 40, 67: 32}.get(self.pdu_type, 48), "3d")

    @property
    def is_placed(self):
        return 6.3e6 <= math.hypot(*self.location) <= 6.5e6 and self.location[:2] != (
            0,
            0,
        )

    @property
    def marking(self):
        return self.raw[129:140].replace(b"\0", b"").decode("latin-1")


def walk_dis(data, key=""):
    pos = 0
    while pos < len(data):
        length = int.from_bytes(data[pos + 8 : pos + 10], "big")
        size = 12
        if len(data) - pos <= 12:
            reason = "tail"
        elif data[pos + 2] not in KNOWN_TYPES:
            reason = "unknown_type"
        elif length < 12:
            reason = "bad_length"
        elif pos + length > len(data):
            reason = "past_end"
        else:
            size = length
            reason = (
                None if Frame(raw=data[pos : pos + size]).is_whole() else "short_body"
            )
        yield Frame(raw=data[pos : pos + size], reason=reason, **_place(key, pos))
        pos += size


def dis_stops(tables):
    return [
        frame
        for key, data in read_recordings(tables, ".bin")
        for frame in walk_dis(data, key)
    ]


def dis_frames(tables):
    return [
        frame for frame in dis_stops(tables) if frame.reason in (None, "short_body")
    ]


def whole(tables, *types):
    return [
        f
        for f in dis_stops(tables)
        if not f.reason and (not types or f.pdu_type in types)
    ]


def _read_varint(data):
    value = 0
    for shift in range(0, 70, 7):
        byte = data.pop(0)
        value |= (byte & 127) << shift
        if byte < 128:
            return value % 2**64
    raise ValueError("endless varint")


def _fields(data, group_number=None):
    fields = defaultdict(list)
    while data:
        number, wire_type = divmod(_read_varint(data), 8)
        if (number, wire_type) == (group_number, 4):
            return fields
        if not 0 < number < 2**29 or wire_type in (4, 6, 7):
            raise ValueError("bad tag")
        if wire_type in (0, 3):
            fields[number, wire_type].append(
                _fields(data, number) if wire_type else _read_varint(data)
            )
        else:
            size = {1: 8, 5: 4}.get(wire_type) or _read_varint(data)
            fields[number, wire_type].append(bytes(data.pop(0) for _ in range(size)))
    if group_number:
        raise ValueError("open group")
    return fields


class Message:
    """A protobuf message merged from all its occurrences."""

    def __init__(self, occurrences):
        self.present, self.fields = bool(occurrences), {}
        for data in occurrences:
            for tag, values in _fields(bytearray(data)).items():
                self.fields.setdefault(tag, []).extend(values)

    def __getitem__(self, number):
        return Message(self.fields.get((number, 2), []))

    def unsigned(self, number):
        return self.fields.get((number, 0), [0])[-1] % 2**32

    def signed(self, number):
        return (self.unsigned(number) + 2**31) % 2**32 - 2**31

    def real(self, number, fmt):
        values = self.fields.get((number, 1 if fmt == "<d" else 5))
        return struct.unpack(fmt, values[-1])[0] if values else 0.0


def _parse_body(data):
    body = Message([data])
    update, destruction = body[2][43], body[2][44]
    return {
        "context": body.signed(1),
        "client": body.signed(3),
        "kind": min((number for number, _ in body[2].fields), default=None),
        "destroyed": destruction.present
        and (destruction[2].unsigned(1), destruction[1].unsigned(1)),
        "update": update.present
        and SimpleNamespace(
            unit=update[1].unsigned(1),
            group=update[2].unsigned(1),
            pertinence=update.signed(3),
            located=update[8].present,
            place=(
                update[8].real(1, "<d"),
                update[8].real(2, "<d"),
                update.real(26, "<f"),
            ),
            heading=update[9].signed(1),
            speed=update.signed(10),
        ),
    }


def walk_protobuf(data, key=""):
    pos = 0
    while pos < len(data):
        length = (
            int.from_bytes(data[pos : pos + 4], "big") if pos + 4 <= len(data) else None
        )
        frame = SimpleNamespace(
            length=length, kind=None, update=False, **_place(key, pos)
        )
        if length is None or not 0 < length <= 1_000_000:
            frame.status = "short_prefix" if length is None else "bad_length"
        elif pos + 4 + length > len(data):
            frame.status = "past_end"
        else:
            try:
                vars(frame).update(
                    _parse_body(data[pos + 4 : pos + 4 + length]), status="ok"
                )
            except (ValueError, IndexError):
                frame.status = "invalid_body"
        yield frame
        if frame.status not in ("ok", "invalid_body"):
            return
        pos += 4 + length


def protobuf_stops(tables):
    return [
        frame
        for key, data in read_recordings(tables, ".pb")
        for frame in walk_protobuf(data, key)
    ]


def valid_messages(tables):
    return [frame for frame in protobuf_stops(tables) if frame.status == "ok"]


def extract_pdf_text(data):
    """Return the normalised text of the first 50 pages, using regexes instead of the xref table."""
    if not data.startswith(b"%PDF-") or not data.rstrip().endswith(b"%%EOF"):
        return "[ERRO]"
    words = []
    for page_id in re.findall(rb"(\d+) 0 R", re.search(rb"/Kids \[(.*?)\]", data)[1])[
        :50
    ]:
        contents_id = re.search(rb"\n%s 0 obj\n.*?/Contents (\d+)" % page_id, data)[1]
        header = re.search(
            rb"\n%s 0 obj\n<< /Length (\d+)(.*?)>>\nstream\n" % contents_id, data
        )
        stream = data[header.end() :][: int(header[1])]
        stream = zlib.decompress(stream) if b"Flate" in header[2] else stream
        for line in re.findall(rb"^\((.*)\) Tj", stream, re.M):
            unescaped, _ = codecs.escape_decode(re.sub(rb"\\([()])", rb"\1", line))
            words += unescaped.decode("cp1252").split()
    text = " ".join(words) or "[VAZIO]"
    return text if len(text) <= 1_000_000 else text[:1_000_000] + "...[TRUNCADO]"
