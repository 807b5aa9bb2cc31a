SELECT documentId, payload.events[1].event AS event, payload.events[1].object AS event_object
FROM pings WHERE docType = 'testpilot'
