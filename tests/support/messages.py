"""Byte-level builders for DIS PDUs, protobuf frames and PDF files."""

import struct
import zlib

LAND_LOCATION_ECEF = (3_362_000.0, -4_493_000.0, -3_022_000.0)


def to_dis_timestamp(clock_ms: int) -> int:
    """Return the smallest DIS header timestamp that decodes to `clock_ms`."""
    return -(-clock_ms * 2_147_483_647 // 3_600_000)


def build_pdu(
    pdu_type: int, body: bytes = b"", timestamp: int = 0, length: int | None = None
) -> bytes:
    """Build a DIS PDU. Pass `length` to declare an incorrect length in the header."""
    declared_length = 12 + len(body) if length is None else length
    return (
        struct.pack(">BBBBIHBx", 6, 1, pdu_type, 1, timestamp, declared_length, 0)
        + body
    )


def ids(*identifiers: int | tuple[int, int, int]) -> bytes:
    """Encode entity or event IDs. An int implies site 1, application 1; 0 is the unset ID."""
    triples = [
        n if isinstance(n, tuple) else (bool(n), bool(n), n) for n in identifiers
    ]
    return b"".join(struct.pack(">3H", *triple) for triple in triples)


def entity_state_pdu(
    entity=1,
    force=1,
    location=LAND_LOCATION_ECEF,
    clock=0,
    velocity=(0, 0, 0),
    angles=(0.3, 0.2, 0.1),
    entity_type=(1, 1, 29, 1, 0, 0, 0),
    marking=b"",
    parameters=0,
    timestamp=None,
):
    """Build an Entity State PDU."""
    body = (
        ids(entity)
        + bytes([force, parameters])
        + struct.pack(">BBH4B", *entity_type) * 2
    )
    body += struct.pack(
        ">3f3d3fI40xB11sI", *velocity, *location, *angles, 2**32 - 1, 1, marking, 9
    )
    records = b"".join(
        struct.pack(">BdIHB", 200, n / 2, 2**31, 9, n) for n in range(parameters)
    )
    return build_pdu(
        1, body + records, to_dis_timestamp(clock) if timestamp is None else timestamp
    )


def entity_state_update_pdu(entity=1, location=LAND_LOCATION_ECEF):
    """Build an Entity State Update PDU."""
    return build_pdu(67, ids(entity) + struct.pack(">2x12x3d12xI", *location, 5))


def fire_pdu(
    shooter, target, event=1, clock=0, location=LAND_LOCATION_ECEF, quantity=1
):
    """Build a Fire PDU."""
    body = ids(shooter, target, 0, event) + struct.pack(
        ">4x3d12xH18x", *location, quantity
    )
    return build_pdu(2, body, to_dis_timestamp(clock))


def detonation_pdu(
    shooter, target, event=1, clock=0, location=LAND_LOCATION_ECEF, result=1
):
    """Build a Detonation PDU."""
    body = ids(shooter, target, 0, event) + struct.pack(
        ">12x3d28xB3x", *location, result
    )
    return build_pdu(3, body, to_dis_timestamp(clock))


def collision_pdu(issuing_entity, colliding_entity):
    """Build a Collision PDU."""
    return build_pdu(4, ids(issuing_entity, colliding_entity, 1) + bytes(30))


def set_data_pdu(fixed=(), variable=()):
    """Build a Set Data PDU from fixed (id, value) and variable (id, bits, padded bytes) datums."""
    body = ids(1, 2) + struct.pack(">I4xII", 77, len(fixed), len(variable))
    body += b"".join(struct.pack(">II", *datum) for datum in fixed)
    return build_pdu(
        19,
        body
        + b"".join(
            struct.pack(">II", datum_id, bits) + raw for datum_id, bits, raw in variable
        ),
    )


def emission_pdu(*systems, emitter=1, event=2, power=1.0):
    """Build an Emission PDU. Each system is a list of beams; each beam is a list of target IDs."""
    body = ids(emitter, event) + bytes([0, len(systems), 0, 0])
    for beams in systems:
        body += struct.pack(">xB2xHB13x", len(beams), 40_000, 3)
        for beam_number, targets in enumerate(beams, start=1):
            body += struct.pack(
                ">xB2x5f20xBB6x", beam_number, 9e9, 0, power, 0, 0, 4, len(targets)
            )
            body += b"".join(ids(target) + bytes(2) for target in targets)
    return build_pdu(23, body)


def transmitter_pdu(frequency, entity=1, radio=1, bandwidth=0.0, power=0.0):
    """Build a Transmitter PDU."""
    return build_pdu(
        25,
        ids(entity)
        + struct.pack(">H8xB43xq2f16x", radio, 2, frequency, bandwidth, power),
    )


def signal_pdu(data=b"ab", entity=1, radio=1, rate=8000, samples=16, bits=None):
    """Build a Signal PDU."""
    bits = len(data) * 8 if bits is None else bits
    return build_pdu(
        26,
        ids(entity) + struct.pack(">HHHIHH", radio, 4, 0, rate, bits, samples) + data,
    )


def encode_varint(value: int) -> bytes:
    """Encode a protobuf varint. Negative values take ten bytes."""
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a protobuf field as varint, double or length-delimited, based on the value's type."""
    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 1) + struct.pack("<d", value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


def framed(body: bytes) -> bytes:
    """Prefix the body with its length as a 4-byte big-endian integer."""
    return struct.pack(">I", len(body)) + body


def update(
    unit=1, group=1, pertinence=0, position=None, height=None, heading=None, speed=None
):
    """Encode the content field of a knowledge update message."""
    body = field(1, field(1, unit)) + field(2, field(1, group)) + field(3, pertinence)
    if position:
        body += field(8, field(1, float(position[0])) + field(2, float(position[1])))
    if heading is not None:
        body += field(9, field(1, heading)) + field(10, speed)
    if height is not None:
        body += encode_varint(26 << 3 | 5) + struct.pack("<f", height)
    return field(43, body)


def encode_destruction(unit=1, group=1):
    """Encode the content field of a destruction message."""
    return field(44, field(1, field(1, unit)) + field(2, field(1, group)))


def frame_message(content: bytes, context: int = 1, client: int = 2) -> bytes:
    """Wrap the content in a length-prefixed protobuf message."""
    return framed(field(1, context) + field(2, content) + field(3, client))


def build_pdf(*pages: bytes, flate: bool = False) -> bytes:
    """Build a PDF with one content stream per page, storing objects in reverse page order."""
    page_object_ids = [3 + 2 * index for index in reversed(range(len(pages)))]
    kids = b" ".join(b"%d 0 R" % object_id for object_id in page_object_ids)
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Kids [%s] >>" % kids,
    ]
    for object_id, page in sorted(zip(page_object_ids, pages)):
        stream, filter_entry = (
            (zlib.compress(page), b"/Filter /FlateDecode") if flate else (page, b"")
        )
        objects.append(
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (object_id + 1)
        )
        objects.append(
            b"<< /Length %d %s >>\nstream\n%s\nendstream"
            % (len(stream), filter_entry, stream)
        )
    data = b"%PDF-1.4\n"
    xref_table = b"xref\n0 %d\n0000000000 65535 f \n" % (len(objects) + 1)
    for object_id, content in enumerate(objects, start=1):
        xref_table += b"%010d 00000 n \n" % len(data)
        data += b"%d 0 obj\n%s\nendobj\n" % (object_id, content)
    return (
        data
        + xref_table
        + b"trailer\n<< /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % len(data)
    )


def build_pdf_page(*lines: bytes) -> bytes:
    """Build a content stream that shows each line as a literal string. Lines must be escaped."""
    return b"BT\n" + b"".join(b"(%s) Tj T*\n" % line for line in lines) + b"ET"
