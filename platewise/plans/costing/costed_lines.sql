-- uses: four_slot_lines
SELECT * FROM four_slot_lines WHERE slot <= 3
