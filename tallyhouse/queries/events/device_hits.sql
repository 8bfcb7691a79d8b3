-- The hits of known users on listed devices, with the device's smallest browser.
SELECT
    *,
    (SELECT min(browser_type) FROM devices WHERE devices.device_id = hit.device_id) AS browser_type
FROM $user_hits AS hit
WHERE device_id IN (SELECT device_id FROM devices)
