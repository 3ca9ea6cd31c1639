"""Whole license texts as templates: ``[...]`` may be left out, ``<n>`` stands
for up to ``n`` words of any kind."""

AS_IS = """
    The software is provided "as is", without warranty of any kind, express or implied, including but not limited to
    the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall <12> be
    liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising
    from, out of or in connection with the software or the use or other dealings in the software.
"""

MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files [(the "Software")], to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions:

    The above copyright notice and this permission notice [(including the next paragraph)] shall be included in all
    copies or substantial portions of the Software.
""" + AS_IS

BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met:

    [1.] Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer.

    [2.] Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_NAMES = """
    [3.] Neither the name of <12> nor the names of <4> contributors may be used to endorse or promote products derived
    from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
    This software is provided by <12> "as is" and any express or implied warranties, including, but not limited to, the
    implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall <12>
    be liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including, but not
    limited to, procurement of substitute goods or services; loss of use, data, or profits; or business interruption)
    however caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence
    or otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage.
"""

ISC = """
    Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.

    The software is provided "as is" and <12> disclaims all warranties with regard to this software including all
    implied warranties of merchantability and fitness. In no event shall <12> be liable for any special, direct,
    indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in
    an action of contract, negligence or other tortious action, arising out of or in connection with the use or
    performance of this software.
"""

ZLIB = """
    This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
    liable for any damages arising from the use of this software.

    Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
    alter it and redistribute it freely, subject to the following restrictions:

    [1.] The origin of this software must not be misrepresented; you must not claim that you wrote the original
    software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated
    but is not required.

    [2.] Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
    software.

    [3.] This notice may not be removed or altered from any source distribution.
"""

#: Whole licenses by label.
LICENSES = {
    "mit-text": MIT,
    "bsd-2-clause": BSD_CONDITIONS + BSD_DISCLAIMER,
    "bsd-3-clause": BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER,
    "isc": ISC,
    "zlib": ZLIB,
}
